"""Jobs that run the feeds, end to end or stage by stage, and audit their raw data."""
