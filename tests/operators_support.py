"""Plain-Python union-find used as the brute-force check of connected components."""


def components_by_union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for left, right in edges:
        find(left)
        if right in first:
            a, b = find(left), find(first[right])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[right] = left
    return {x: find(x) for x in parent}
