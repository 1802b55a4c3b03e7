"""Writers for stored tables, CSV exports, the file archive and problem logs."""
