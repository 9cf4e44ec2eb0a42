"""Customer profiles, identity resolution and purchase behavior."""
