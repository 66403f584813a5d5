"""Scheduled jobs that build and publish the prospect table."""
