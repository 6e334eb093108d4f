"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _extract_digits(match):
    return [int(char) for char in match[0] if char in string.digits]


def _is_luhn_valid(digits):
    return (
        sum(
            digit * 2 - 9 * (digit > 4) if i % 2 else digit
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(_extract_digits(match)) <= 19
        and _is_luhn_valid(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def rule_spans(text, rules):
    """Return (kind, start, end) for every valid match, sorted by start offset and then by rule order."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def build_findings_row(doc_id, text, rules):
    spans = rule_spans(text, rules)
    serialized = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *(sum(span[0] == kind for span in spans) for kind in rules),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def text_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text, width):
    words = WORD_PATTERN.findall((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def similarity_components(rows, width, threshold_percent):
    """Return (id, shingle count, component id, degree) for (id, text) rows, using all-pairs Jaccard similarity."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    neighbors = []
    for i, shingle_set in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in shingle_set for j in inverted_index[shingle] if j != i
        )
        neighbors.append(
            {
                j
                for j, n in overlaps.items()
                if 100 * n
                >= threshold_percent * (len(shingle_set) + len(shingle_sets[j]) - n)
            }
        )
    result = []
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while (
            frontier := set().union(*(neighbors[node] for node in frontier)) - visited
        ):
            visited |= frontier
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        result.append((doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])))
    return result


def top_k(queries, corpus, k):
    """Return the top-k (query id, rank, id, score) for (id, {term: weight}) rows, with scores clamped to 64 bits."""
    results = []
    for query_id, query_vector in queries:
        scored = [
            (
                -sum(query_vector[term] * vector.get(term, 0) for term in query_vector),
                key,
            )
            for key, vector in corpus
            if key != query_id
        ]
        scored = [(max(1 - 2**63, min(score, 2**63 - 1)), key) for score, key in scored]
        results += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def quantized(rows):
    return [
        (key, {i: math.floor(256 * x) for i, x in enumerate(vector)})
        for key, vector in rows
        if key is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def best_branches(messages, n_branches):
    """Return the top (tree, branch, score, texts) for (tree, id, parent, role, text, score) rows by walking every path."""
    messages_by_key = {message[:2]: message for message in messages}
    paths = defaultdict(list)
    for leaf_key in messages_by_key.keys() - {
        (message[0], message[2]) for message in messages
    }:
        path = [messages_by_key[leaf_key]]
        while (
            parent := messages_by_key.get((leaf_key[0], path[0][2]))
        ) and parent not in path:
            path.insert(0, parent)
        if not parent:
            scores = [message[5] for message in path if message[5] is not None]
            mean = sum(scores) / len(scores) if scores else None
            paths[leaf_key[0]].append(
                (
                    math.inf if mean is None else -mean,
                    -len(path),
                    leaf_key[1],
                    mean,
                    path,
                )
            )
    return [
        (tree_id, branch, mean, tuple(message[4] for message in path))
        for tree_id, candidates in paths.items()
        for branch, (*_, mean, path) in enumerate(sorted(candidates)[:n_branches], 1)
    ]


def conversation_digests(rows):
    """Return (id, turn count, turns digest, assistant text length, assistant text digest) for (id, turn, role, text) rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (math.inf if turn is None else turn, role or "", text or "")
        )
    digests = []
    for conv_id, turns in conversations.items():
        assistant_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        lines = (f"{role}\n{text}\n" for _, role, text in sorted(turns))
        digests.append(
            (
                conv_id,
                len(turns),
                sha256(*lines),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return digests


def hash_leaf(*fields):
    return sha256(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def build_merkle_tree(hashes, fanout):
    """Return the Merkle root and each leaf's inclusion proof, as (left, right) sibling hashes per level."""
    nodes, proofs = [(leaf_hash, [i]) for i, leaf_hash in enumerate(hashes)], [
        [] for _ in hashes
    ]
    while len(nodes) > 1:
        sibling_groups, nodes = [
            nodes[i : i + fanout] for i in range(0, len(nodes), fanout)
        ], []
        for siblings in sibling_groups:
            digests = [digest for digest, _ in siblings]
            for position, (_, leaves) in enumerate(siblings):
                for leaf in leaves:
                    proofs[leaf].append(
                        ("".join(digests[:position]), "".join(digests[position + 1 :]))
                    )
            nodes.append(
                (sha256(*digests), [leaf for _, leaves in siblings for leaf in leaves])
            )
    return nodes[0][0], proofs


def manifest(rows, fanout=2):
    """Return the Merkle root and the (key, group, leaf, subroot, proof) entries for (key, group, leaf) rows."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], row[2])):
        groups[row[1] is not None, (row[1] or "").encode()].append(row)
    subtrees = [
        (groups[name], *build_merkle_tree([row[2] for row in groups[name]], fanout))
        for name in sorted(groups)
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for _, subroot, _ in subtrees], fanout
    )
    return root, [
        (*row, subroot, (*proof, *subroot_proof))
        for (members, subroot, proofs), subroot_proof in zip(subtrees, subroot_proofs)
        for row, proof in zip(members, proofs)
    ]


def audit_manifest(documents, is_tampered):
    """Yield an audit row per (id, text, lang, source, n_chars) row, verifying tampered rows with `n_chars` + 1."""
    leaves, presented_hashes = [], {}
    for doc_id, text, lang, source, n_chars in documents:
        leaves.append((doc_id, lang, hash_leaf(doc_id, source, lang, n_chars, text)))
        presented_n_chars = None if n_chars is None else n_chars + is_tampered(doc_id)
        presented_hashes[leaves[-1][2]] = hash_leaf(
            doc_id, source, lang, presented_n_chars, text
        )
    root, entries = manifest(leaves)
    for doc_id, _, leaf, subroot, proof in entries:
        computed_root = presented_hashes[leaf]
        for left, right in proof:
            computed_root = sha256(left, computed_root, right)
        yield doc_id, leaf, subroot, root, sha256(
            *map("".join, proof)
        ), computed_root, computed_root == root


def template_levels(pages, ngram_size=8):
    """Return each block's template level (0 to 3) by looking up every token n-gram. `pages` holds one host's distinct pages as lists of blocks."""
    ngram_index, streams = defaultdict(list), []
    for page_idx, blocks in enumerate(pages):
        container_keys = [(block.container, block.hint) for block in blocks]
        streams.append(
            stream := [
                (token, i)
                for i, block in enumerate(blocks)
                for token in block.tokens.split(" ")
            ]
        )
        for start in range(len(stream) - ngram_size + 1):
            ngram, (i, *_) = zip(*stream[start : start + ngram_size])
            slots = [
                (blocks[i].zone, side.count(container_keys[i]))
                for side in (container_keys[:i], container_keys[i:])
            ]
            ngram_index[ngram].append((page_idx, start, slots))
    token_levels = [[0] * len(stream) for stream in streams]
    for occurrences in ngram_index.values():
        n_pages = len({page_idx for page_idx, _, _ in occurrences})
        for page_idx, start, slots in occurrences if n_pages > 1 else []:
            same_slot_pages = [
                [
                    other_page
                    for other_page, _, other_slots in occurrences
                    if other_slots[side] == slots[side]
                ]
                for side in (0, 1)
            ]
            first_block, last_block = (
                streams[page_idx][i][1] for i in (start, start + ngram_size - 1)
            )
            is_fixed = first_block == last_block and any(
                len(set(matches)) >= 5 and len(matches) >= 0.95 * len(occurrences)
                for matches in same_slot_pages
            )
            for i in range(start, start + ngram_size):
                token_levels[page_idx][i] = max(
                    token_levels[page_idx][i], 3 if is_fixed else min(n_pages - 1, 2)
                )
    levels_by_block = [[[] for _ in blocks] for blocks in pages]
    for blocks, stream, page_levels in zip(levels_by_block, streams, token_levels):
        for (_, i), level in zip(stream, page_levels):
            blocks[i].append(level)
    return [
        [sorted(block)[-math.ceil(0.8 * len(block))] for block in blocks]
        for blocks in levels_by_block
    ]


def pack_by_dot_product(items, capacity):
    """Bin-pack with the dot-product heuristic, returning (index of the bin's first item, offset in the bin) per item."""
    weights = [
        sum(column) / len(items) / limit**3
        for column, limit in zip(zip(*items), capacity)
    ]
    unpacked = sorted(range(len(items)), key=items.__getitem__)
    placements = {}
    while unpacked:
        free_capacity, first_item = capacity, None
        while candidates := [
            i for i in unpacked if all(map(int.__le__, items[i], free_capacity))
        ]:
            best = max(
                candidates,
                key=lambda i: sum(
                    map(math.prod, zip(weights, items[i], free_capacity))
                ),
            )
            first_item = best if first_item is None else first_item
            placements[best], free_capacity = (
                first_item,
                capacity[0] - free_capacity[0],
            ), list(map(int.__sub__, free_capacity, items[best]))
            unpacked.remove(best)
    return [placements[i] for i in range(len(items))]


def url_verdict(url, rules, is_blocklisted):
    """Return (host, path, rule, verdict) for a URL, using the longest matching (verdict, host, path) rule."""
    host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    host = host.translate(_ASCII_LOWERCASE_TABLE)
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, default=(0, None, "block" if is_blocklisted else "allow"))[
            1:
        ],
    )
