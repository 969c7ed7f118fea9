"""Long-running streaming services.

Each service is a class that stores its tables and checkpoints under a ``home`` directory, which several
services may share. Its ``start`` method takes streaming DataFrames and resumes from the last checkpoint.
"""
