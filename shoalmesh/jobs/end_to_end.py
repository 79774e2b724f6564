"""End-to-end pipeline that converts and loads delivery files, then queries a region's nodes."""

from pyspark.sql import DataFrame, SparkSession

from shoalmesh.functions.boxes import Box
from shoalmesh.jobs.conversion import convert_folder
from shoalmesh.jobs.loading import load_converted
from shoalmesh.jobs.lookups import cluster_store, region_with_face_counts
from shoalmesh.regions import EXAMPLE_REGION
from shoalmesh.sources.decoders import Decoder, decode_npz
from shoalmesh.sources.store import TableStore


def convert_load_query(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    box: Box = EXAMPLE_REGION,
    decoder: Decoder = decode_npz,
) -> DataFrame:
    """Convert into `<output_folder>/converted`, load into `<output_folder>/loaded`, and query.

    The loaded mesh is clustered by location to speed up this query and later ones.

    Each stage reads only the previous stage's stored output and overwrites its own. Stages can
    therefore run independently, and the pipeline is safe to rerun after a failure at any point.
    """
    converted_folder = f"{output_folder}/converted"
    store = TableStore(spark, f"{output_folder}/loaded")
    convert_folder(spark, input_folder, converted_folder, decoder)
    load_converted(store, converted_folder)
    cluster_store(store)
    return region_with_face_counts(store, box)
