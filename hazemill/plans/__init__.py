"""Jobs that write to a warehouse: loads, mart builds and end-to-end runs. All are idempotent and restartable."""
