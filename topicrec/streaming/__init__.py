"""Streaming jobs that incrementally update tables as purchases and descriptions arrive.

Watermarks are not used because orders can arrive weeks late and must never be dropped.
"""
