"""Jobs and steps that build and maintain the product master."""
