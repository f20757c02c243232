"""Made-up store and database clients for the tests.

They have the signatures of the real ones and keep what tasks write as files.
"""

import os


class Files:
    """Values by key, one file each, so that every task sees them."""

    def __init__(self, folder):
        self.folder = str(folder)
        os.makedirs(self.folder, exist_ok=True)

    def _path(self, key):
        return os.path.join(self.folder, key.encode().hex() or "empty")

    def has(self, key):
        return os.path.exists(self._path(key))

    def put(self, key, value):
        with open(self._path(key), "w", encoding="utf-8") as f:
            f.write(f"{key}\0{value}")

    def all(self):
        found = {}
        for name in os.listdir(self.folder):
            with open(os.path.join(self.folder, name), encoding="utf-8", newline="") as f:
                key, value = f.read().split("\0")
            found[key] = value
        return found


class Redis:
    def __init__(self, folder):
        self.files = Files(folder)
        self.waiting = []

    def pipeline(self, transaction=True, shard_hint=None):
        return self

    def hset(self, name, key=None, value=None, mapping=None, items=None):
        assert mapping is None and items is None
        self.waiting.append((f"{name}/{key}", value))

    def set(self, name, value, ex=None, px=None, nx=False, xx=False):
        assert ex is None and px is None
        self.waiting.append((name, value))

    def execute(self, raise_on_error=True):
        for key, value in self.waiting:
            self.files.put(key, value)
        self.waiting = []

    def close(self):
        assert not self.waiting


class HBase:
    def __init__(self, folder):
        self.files = Files(folder)

    def table(self, name):
        assert name == "monitor_flow"
        return self

    def batch(self, timestamp=None, batch_size=None, transaction=False, wal=True):
        return self

    def put(self, row, data, wal=None):
        for column, value in data.items():
            self.files.put(f"{row.decode()}/{column.decode()}", value.decode())

    def send(self):
        pass

    def close(self):
        pass


class Database:
    """A connection that knows the update and the insert of a two-column table."""

    def __init__(self, folder):
        self.files = Files(folder)
        self.rowcount = -1

    def cursor(self):
        return self

    def execute(self, sql, params):
        if sql.startswith("UPDATE"):
            value, key = params
            self.rowcount = int(self.files.has(key))
        else:
            key, value = params
            assert not self.files.has(key)
            self.rowcount = 1
        if self.rowcount:
            self.files.put(key, value)

    def commit(self):
        pass

    def close(self):
        pass
