"""Planning of provider requests: supply lifetimes, download chunks and request windows."""
