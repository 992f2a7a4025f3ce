import itertools
import random

from geodemand.operators.regions import label_regions
from geodemand.storage import create_small_table
from tests.compare import collect_sorted_rows


def flood_fill(cells):
    unvisited, rows = set(cells), []
    for start_cell in sorted(cells):
        region = [start_cell] if start_cell in unvisited else []
        unvisited.discard(start_cell)
        for row, col in region:
            neighbors = unvisited & set(
                itertools.product(range(row - 1, row + 2), range(col - 1, col + 2))
            )
            unvisited -= neighbors
            region.extend(neighbors)
        rows += [
            (*cell, 2, *start_cell, len(region), 2 * len(region)) for cell in region
        ]
    return sorted(rows)


def test_label_regions_matches_flood_fill_across_all_tile_sizes(spark):
    rng = random.Random(7)
    random_cells = {
        cell
        for cell in itertools.product(range(-40, 40), range(470, 550))
        if rng.random() < 0.42
    }
    long_diagonal = {(step, -step) for step in range(-9000, 9000)}
    u_shape = (
        {(100, col) for col in range(500, 1100)}
        | {(102, col) for col in range(400, 1100)}
        | {(101, 1100)}
    )
    cells = (
        random_cells
        | long_diagonal
        | u_shape
        | {(-92_160, -184_320), (92_160, 184_320)}
    )
    cells_df = create_small_table(
        spark,
        [(*cell, 2) for cell in cells],
        "cell_row int, cell_col int, calls bigint",
    )
    assert collect_sorted_rows(label_regions(cells_df)) == flood_fill(cells)
