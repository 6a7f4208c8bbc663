"""Readers for the shop tables and raw logs, line validation and text sinks."""
