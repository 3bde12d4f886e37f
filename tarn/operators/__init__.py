"""Generic DataFrame operators with no user-profile logic and no writes to lake tables."""
