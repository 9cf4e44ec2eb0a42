"""Jobs that build all master tables and export the reports derived from them."""
