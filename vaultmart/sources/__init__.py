"""Readers for the three order sheets and for spreadsheet workbooks."""
