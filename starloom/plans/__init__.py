"""The rental warehouse: its loads, and the jobs and reports built on them."""
