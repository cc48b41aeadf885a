"""DataFrame-to-DataFrame operators over readings, stations and code tables."""
