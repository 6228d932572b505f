"""Network-wide rollups of KPI results: headline counts and top and bottom rankings."""
