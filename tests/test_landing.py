"""Landing remote files, with contents made up for the tests."""

import io
import os

import pytest
from meterline.sources import fetch


class Broken(io.BytesIO):
    """A download that ends in an error after its first piece."""

    def read(self, size=-1):
        if self.tell():
            raise ConnectionError("reset")
        return super().read(4)


def test_a_broken_landing_leaves_the_earlier_file(scratch):
    path = scratch + "/feed/file.bin"
    data = bytes(range(256)) * 9000
    assert fetch.land(path, io.BytesIO(data)) == len(data)
    with pytest.raises(ConnectionError):
        fetch.land("file:" + path, Broken(b"new content"))
    assert open(path, "rb").read() == data and os.listdir(scratch + "/feed") == ["file.bin"]
