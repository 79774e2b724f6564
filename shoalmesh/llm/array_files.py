"""Store named NumPy arrays in Arrow IPC files on shared storage for tasks to memory-map.

Folders must be fully qualified URIs. Mounted filesystems are supported, as is any other storage
that PyArrow can access from the executors.
"""

from collections.abc import Mapping
from uuid import uuid4

import numpy as np
import pyarrow as pa

from shoalmesh.sources.filesystem import resolve_uri_on_executor


def write_arrays(folder: str, name: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write the arrays to a file atomically, so that task retries are safe."""
    columns = {
        key: pa.LargeListArray.from_arrays([0, len(array)], array)
        for key, array in arrays.items()
    }
    batch, (fs, path) = pa.record_batch(columns), resolve_uri_on_executor(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid4().hex}"
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    fs.move(temp_path, f"{path}/{name}")


def open_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """Return read-only views of a file's arrays, downloading it if not on a mounted filesystem."""
    fs, path = resolve_uri_on_executor(folder)
    batch = pa.ipc.open_file(fs.open_input_file(f"{path}/{name}")).get_batch(0)
    return {key: batch[key].values.to_numpy() for key in batch.schema.names}
