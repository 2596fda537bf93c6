"""Point-in-box range join whose cost scales with the number of matches.

Boxes and points are joined on caller-defined grid cells. Small cells are joined directly. In an
oversized cell, a box that does not overlap the points' extent is dropped, and one that covers the
extent matches every point. Only partially overlapping boxes continue to a finer grid over that
extent. Extents shrink at every level, and a box cannot partially overlap a set of identical points.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.primitives.joins import Multimap, lookup
from payweir.workspace import materialize

MAX_CELL_POINTS = 256
CUTS_PER_AXIS = 4


def range_join_points(
    boxes: DataFrame, points: DataFrame, cell: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Join each box to the points in the same ``cell`` that fall within its inclusive bounds.

    A point has a ``point_id`` and a column for each of the ``axes``. A box has a ``box_id`` and,
    for each axis x, ``x_from`` and ``x_to``. Both inputs are scanned several times.
    """
    cell, output_columns = list(cell), list(
        dict.fromkeys(boxes.columns + points.columns)
    )
    covers_extent = _all_axes_predicate(
        axes, "{0}_from <= {0}_low AND {0}_high <= {0}_to"
    )
    overlaps_extent = _all_axes_predicate(
        axes, "{0}_from <= {0}_high AND {0}_low <= {0}_to"
    )
    candidates = []
    while not boxes.isEmpty():
        oversized_cells = materialize(_find_oversized_cells(points, cell, axes))
        if oversized_cells.isEmpty():
            break
        boxes_with_extent = lookup(boxes, oversized_cells, cell, "box_id")
        points_with_extent = lookup(points, oversized_cells, cell, "point_id")
        small_cell_boxes = boxes_with_extent.where("crowd IS NULL").select(
            *boxes.columns
        )
        small_cell_points = points_with_extent.where("crowd IS NULL").select(
            *points.columns
        )
        candidates.append(small_cell_boxes.join(small_cell_points, cell))

        overlapping_boxes = materialize(boxes_with_extent.where(overlaps_extent))
        oversized_cell_points = materialize(
            points_with_extent.where("crowd IS NOT NULL")
        )
        if not (
            covering_boxes := overlapping_boxes.where(covers_extent).select(
                *boxes.columns
            )
        ).isEmpty():
            points_by_cell = Multimap(
                oversized_cell_points.select(*points.columns), cell, "point_id"
            )
            candidates.append(points_by_cell.join(covering_boxes, "box_id"))

        bin_columns = {axis: f"{axis}_part_{len(cell)}" for axis in axes}
        box_bin_exprs = [
            f"explode({_bin_range_sql(axis)}) AS {name}"
            for axis, name in bin_columns.items()
        ]
        point_bin_exprs = [
            f"{_bin_index_sql(axis, axis)} AS {name}"
            for axis, name in bin_columns.items()
        ]
        boxes = overlapping_boxes.where(f"NOT ({covers_extent})").selectExpr(
            *boxes.columns, *box_bin_exprs
        )
        points = oversized_cell_points.selectExpr(*points.columns, *point_bin_exprs)
        cell = [*cell, *bin_columns.values()]
    candidates.append(boxes.join(points, cell))
    in_bounds = _all_axes_predicate(axes, "{0} BETWEEN {0}_from AND {0}_to")
    return reduce(
        DataFrame.union,
        (df.where(in_bounds).select(*output_columns) for df in candidates),
    )


def _all_axes_predicate(axes: Sequence[str], template: str) -> str:
    return " AND ".join(map(template.format, axes))


def _find_oversized_cells(
    points: DataFrame, cell: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Return the cells over ``MAX_CELL_POINTS``, with their point count (``crowd``) and extent."""
    extents = points.groupBy(*cell).agg(
        F.count("*").alias("crowd"),
        *(F.min(axis).alias(f"{axis}_low") for axis in axes),
        *(F.max(axis).alias(f"{axis}_high") for axis in axes),
    )
    return extents.where(F.col("crowd") > MAX_CELL_POINTS)


def _bin_range_sql(axis: str) -> str:
    return f"sequence({_bin_index_sql(axis, f'{axis}_from')}, {_bin_index_sql(axis, f'{axis}_to')})"


def _bin_index_sql(axis: str, value: str) -> str:
    """Build SQL for a value's equal-width bin index along an axis, clamped to the extent."""
    low, high = f"{axis}_low", f"{axis}_high"
    clamped = f"least(greatest({value}, {low}), {high})"
    fraction = f"coalesce(try_divide({clamped} - {low}, {high} - {low}), 0)"
    return f"least(int({fraction} * {CUTS_PER_AXIS}), {CUTS_PER_AXIS - 1})"
