"""Audit, publish and monitor clinical trial site, shipment and dosing feeds with PySpark."""
