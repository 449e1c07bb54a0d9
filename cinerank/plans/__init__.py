"""Jobs: each function takes a SparkSession and the folder holding the input tables.

They compose the operators into the reports and models a user runs, reading
``ratings``, ``movies``, ``rating_lines`` and ``movie_lines`` from that folder.
"""
