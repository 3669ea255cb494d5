"""Structured Streaming jobs over the application feed.

Every sink is written per micro-batch into ``<folder>/batch_id=<n>`` with
overwrite, so a batch replayed after a restart from its checkpoint replaces
its own output instead of adding to it: no lost or repeated rows.
"""
