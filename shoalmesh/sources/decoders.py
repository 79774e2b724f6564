"""Decoders that parse file bytes into named matrices. Decoders raise on corrupt files."""

import io
from collections.abc import Callable, Mapping

import numpy as np

Decoder = Callable[[bytes], Mapping[str, np.ndarray]]

_HDF5_SIGNATURE = b"\x89HDF\r\n\x1a\n"
_HDF5_OFFSETS = (0, 512)


def decode_npz(content: bytes) -> dict[str, np.ndarray]:
    """Decode all arrays in a NumPy archive, reading it in full to detect any corruption."""
    with np.lib.npyio.NpzFile(io.BytesIO(content), allow_pickle=False) as archive:
        if corrupt_member := archive.zip.testzip():
            raise ValueError(f"Bad checksum in {corrupt_member}.")
        return {name: _to_matrix(archive[name]) for name in archive.files}


def decode_mat(content: bytes) -> dict[str, np.ndarray]:
    """Decode all variables in a MATLAB file. Executors need h5py for v7.3 and SciPy otherwise."""
    if any(content.startswith(_HDF5_SIGNATURE, offset) for offset in _HDF5_OFFSETS):
        import h5py

        with h5py.File(io.BytesIO(content), "r") as file:
            return {
                name: _to_matrix(item)
                for name, item in file.items()
                if not name.startswith("#")
            }

    import scipy.io

    variables = scipy.io.loadmat(io.BytesIO(content))
    return {
        name: _to_matrix(item)
        for name, item in variables.items()
        if not name.startswith("__")
    }


def try_decode(decoder: Decoder, content: bytes) -> Mapping[str, np.ndarray] | None:
    """Return a file's decoded variables, or None if the file is corrupt."""
    try:
        return decoder(content)
    except (ImportError, MemoryError):
        # These are environment errors, so fail the task instead of marking the file as corrupt.
        raise
    except Exception:
        return None


def _to_matrix(variable) -> np.ndarray:
    """Convert a variable to a 2D array. Non-numeric variables, such as dates, become empty arrays."""
    array = np.atleast_2d(variable)
    if array.dtype.kind not in "biuf":
        return np.empty((0, 0))
    return array.reshape(array.shape[0], int(np.prod(array.shape[1:])))


DECODERS: dict[str, Decoder] = {"npz": decode_npz, "mat": decode_mat}
