"""Default values for job parameters. Dates use the YYYYMMDD format."""

# The activity types reported to the downstream system.
REPORTED_TYPES = (35, 36, 7)

# The reporting year.
START = "20240101"
END = "20241231"

# A day that is known to have reported activities.
PROBE_DAY = "20220101"

# The snapshot date of the source database. Later activities are scheduled appointments.
AS_OF = "20250401"

# By default, the source database truncates a concatenated list to this many bytes.
LIST_LIMIT_BYTES = 1024
