"""Reading feeds and tables, and publishing tables and text exports."""
