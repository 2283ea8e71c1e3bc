"""Structured Streaming jobs over landed feeds.

Each job appends a micro-batch to a landing store and then recomputes only
what the batch touches from everything stored so far, so its result does not
depend on batch sizes, arrival order or restarts.  Progress lives in the
stream's checkpoint; a replayed batch appends copies that every computation
already collapses by feed id.
"""
