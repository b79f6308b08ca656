"""Analysis of temperature logs and live tracker data beyond breach detection."""
