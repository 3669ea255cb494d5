"""Report shapes for BI tools and dashboards, audits, catalog publishing and refresh plans."""
