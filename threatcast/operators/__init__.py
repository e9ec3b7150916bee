"""DataFrame-to-DataFrame operators of the blacklisting workflow."""
