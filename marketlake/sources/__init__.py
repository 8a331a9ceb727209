"""Reading the raw feed, the staging layer and the table store."""
