"""The weekly report, its base queries, and derived summaries and trends."""
