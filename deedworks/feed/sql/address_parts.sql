-- A one-line address as a struct. `shape` has one letter per word before the state: U if it is capitalised.
list_transform(
    list_transform(
        list_transform([{{words $1}}], lambda w: struct_pack(w := w, shape := array_to_string(
            list_transform(w[:-3], lambda word: IF(regexp_matches(word, '^\p{Lu}'), 'U', 'x')), ''))),
        lambda a: struct_pack(w := a.w, stop := length(rtrim(a.shape, 'x')),
                              start := length(rtrim(rtrim(a.shape, 'x'), 'U')))),
    lambda b: struct_pack(
        address := nullif(IF(len(b.w) < 4, $1, array_to_string(b.w[1:b.start] || b.w[b.stop + 1:-3], ' ')), ''),
        city := nullif(IF(len(b.w) < 4, NULL, array_to_string(b.w[b.start + 1:b.stop], ' ')), ''),
        state := IF(len(b.w) < 4, NULL, b.w[-2]),
        zip_code := IF(len(b.w) < 4, NULL, b.w[-1]))
)[1]
