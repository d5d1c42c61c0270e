"""Spark-native analytics for decoded vessel position messages.

Composable ``DataFrame -> DataFrame`` operators load the message feed, attach
each vessel's flag state, enforce types and valid ranges, search by vessel,
list, box, radius, area or flag, and compute per-flag and per-vessel
summaries, track ends and map layers, all with built-in Spark expressions.
``wakeline.plans`` holds ready-made jobs over a folder of input tables,
``wakeline.streaming`` the same work over a stream of arriving files, and
``python -m wakeline`` runs any job by name.
"""

__version__ = "0.2.0"
