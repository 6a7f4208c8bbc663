"""The queries: each is a DataFrame function plus an adapter over a tables folder."""
