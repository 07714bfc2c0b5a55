"""Activity reporting, refresh jobs and outreach analytics for membership data, on PySpark."""
