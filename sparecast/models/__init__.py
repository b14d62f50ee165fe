"""Ridge, boosted-tree and recurrent models, fitted and applied on the executors."""
