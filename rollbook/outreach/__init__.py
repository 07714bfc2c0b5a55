"""Outreach metrics by contact, staff member and location.

A touch is a distinct pair of a dated live activity and a target contact; duplicate links count once.
"""
