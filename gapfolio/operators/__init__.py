"""DataFrame-to-DataFrame transformations. They take no paths, so they compose freely.

Most are lazy. Those that iterate or reuse an expensive result compute it eagerly and
materialize it in shared scratch storage (see ``sources.storage.materialize``).
"""
