"""Jobs: operators chained per month, with their stage tables written."""
