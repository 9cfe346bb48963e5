import pyarrow as pa
import pyarrow.compute as pc

from kerbside.operators.tiles import (
    reduce_tile_reports,
    partition_into_tiles,
    map_tiles,
    map_tiles_with_context,
)
from kerbside.sources.scratch import checkpoint


def test_each_tile_receives_its_context_and_sorted_rows(spark, either_size):
    def forward_to_next_tile(last_rows: pa.Table) -> list[pa.Table]:
        return [
            last_rows.set_column(
                1, "tile", pc.add(last_rows["tile"], pa.scalar(1, pa.int32()))
            )
        ] * 2

    def collect_ids(tile: pa.Table, context: pa.Table) -> list[pa.Table]:
        id_columns = {"ids": tile["id"], "notes": context["id"]}
        return [
            pa.table(
                {
                    name: pa.array([ids.to_pylist()], pa.list_(pa.int64()))
                    for name, ids in id_columns.items()
                }
            )
        ]

    tiled_df = checkpoint(partition_into_tiles(spark.range(50_000, 0, -1), 4, "id"))
    schema = "id bigint, tile int"
    context_df = reduce_tile_reports(
        map_tiles(tiled_df, lambda tile: [tile[-1:]], schema),
        forward_to_next_tile,
        schema,
    )
    tiles = sorted(
        map_tiles_with_context(
            tiled_df, context_df, collect_ids, "ids array<bigint>, notes array<bigint>"
        ).collect()
    )
    assert [row_id for tile in tiles for row_id in tile.ids] == list(range(1, 50_001))
    assert [tile.notes for tile in tiles] == [
        [],
        *([tile.ids[-1]] * 2 for tile in tiles[:3]),
    ]
