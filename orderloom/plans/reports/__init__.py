"""The printed reports on the stored tables, order rankings, and exports."""
