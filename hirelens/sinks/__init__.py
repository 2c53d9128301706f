"""Writers: versioned tables, CSV exports and outbound requests."""
