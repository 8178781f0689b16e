-- Every clean line with all its ancestors.
FROM flat_lines
