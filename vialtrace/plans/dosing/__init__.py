"""Reports on patient and site dosing adherence, and on doses potentially affected by cold-chain breaches."""
