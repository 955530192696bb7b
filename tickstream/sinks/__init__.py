"""Writers of tables, quarantines, CSV tables, text reports and archives."""
