"""Structured Streaming jobs that keep tables up to date as election results arrive.

A section can report days late and must still be counted, so no job uses a watermark to drop rows.
Each job's output matches the equivalent batch job, regardless of micro-batch boundaries or order.
"""
