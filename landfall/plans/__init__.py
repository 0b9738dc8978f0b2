"""Jobs that write: loading, merging, maintaining and publishing the arrivals star.

Each job takes a session and a source, writes under ``output_dir`` (by default a new folder in the
shared scratch space) and returns what it saved, as read back.
"""
