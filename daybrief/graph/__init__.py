"""Messenger contact graph algorithms: connected components, communities and influence.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one
iteration and query plans do not grow.
"""
