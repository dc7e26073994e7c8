"""Writers: versioned tables, packet files and JSON exports."""
