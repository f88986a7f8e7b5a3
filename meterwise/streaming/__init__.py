"""Streaming jobs that handle late, duplicate and corrected trips.

Each job processes all available input and then stops. Rerunning it with the same ``output_dir`` resumes from its
checkpoint, whether the previous run completed or was interrupted. No watermark is used, because late rows must be
included no matter how late they arrive.
"""
