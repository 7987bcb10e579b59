"""Structured Streaming versions of ingest, silence and phase alerts, preparation alerts and chat commands.

Every stream reads landed files with a fixed schema, keeps its progress in a checkpoint, and commits each
micro-batch's changes to a ledger under its number, so one that is tried again changes nothing.
"""
