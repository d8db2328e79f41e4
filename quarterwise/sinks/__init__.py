"""Writers of reports and staged tables."""
