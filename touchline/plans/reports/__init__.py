"""The nine standard reports, report publishing, and SQL views over the warehouse."""
