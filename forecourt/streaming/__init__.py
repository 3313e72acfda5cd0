"""Structured Streaming jobs for the feeds.

Each job processes the files that have arrived since its last run and then stops. Rerun it on
the same lake to resume from its checkpoint. There are no watermarks, because late data is
always accepted; deduplication keys are stored in tables instead of in executor state.
"""
