"""Where data comes from: stored tables, the upstream listing and landed bundles."""
