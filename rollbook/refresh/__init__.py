"""Jobs that refresh stored tables atomically.

Each job takes its target table as an argument. An accompanying dry run executes the job against a
scratch table and returns the result, so the job can be tested safely on real data.
"""
