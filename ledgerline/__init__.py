"""Contract-driven Spark jobs that turn monthly benefit-programme workbooks into trusted tables.

Layers: workbook cell grids (Bronze) -> typed, validated rows (Silver) -> a star
schema (Gold) -> governed ratio metrics -> monitoring history.
"""

__version__ = "0.1.0"
