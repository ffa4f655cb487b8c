"""DataFrame transformations. Writing the results is handled by `askframe.plans`."""
