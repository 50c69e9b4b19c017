-- Current commit per group, topic and partition: latest commit time, ties by larger offset.
SELECT group_id, topic, "partition",
       arg_max(committed_offset, struct_pack(t := commit_time, o := committed_offset)) AS committed_offset,
       max(commit_time) AS commit_time,
       arg_max(struct_pack(m := metadata), struct_pack(t := commit_time, o := committed_offset)).m AS metadata,
       count(*) AS commits
FROM committed_offsets GROUP BY 1, 2, 3
