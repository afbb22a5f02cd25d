"""Reads of named tables, the watermarked extract, landing files and table storage."""
