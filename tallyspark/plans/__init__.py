"""The models, reports and load procedures, as DataFrame functions."""
