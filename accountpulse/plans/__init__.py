"""End-to-end plans: silver and gold refreshes, backfills, incremental merges and model refreshes."""
