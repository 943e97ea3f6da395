"""Test table builders and pure-Python reference implementations of jobs."""
