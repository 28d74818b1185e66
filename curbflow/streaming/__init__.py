"""Structured Streaming jobs that consume the ride topics.

By default, a job processes all available messages, stops and returns its stored result. With
``live=True`` it runs continuously. Rerunning a job with the same ``output_dir`` resumes it.
"""
