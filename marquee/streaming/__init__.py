"""Structured Streaming jobs: request streams and the keystroke stream.

Every job keeps its progress in a checkpoint folder, so stopping and starting
it again neither loses nor repeats output rows.
"""
