"""Jobs and steps for the promotion plan and its mailing lists."""
